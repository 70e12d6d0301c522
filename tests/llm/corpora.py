"""Small test corpora. All texts, including the insults, are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ko ki ta to ti na no mi mu ra ri".split(),
    "bb": "sch ung ber ein lich keit ver ach tz ü ß".split(),
    "cc": "пра вда сло во ние ост ель ный ски жи".split(),
}
INSULTS = ["numbskull", "dunderhead", "nitwit"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34 !!!",
    "  two   spaces\xa0and\u2003others ",
    "İß ǅ 😀 \x00 e\u0301 日本語のテキスト。",
    "same " * 40,
    "w" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key doc rate copies target source_size weight size count score toxicity language fingerprint
    digest bucket block partner class_id n_links ids encoded token rule verdict host path segment
    n_turns first number keys shard tile rank query_id label draw chars toxic training""".split()


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language, split into sentences."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 7) for word in words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))
