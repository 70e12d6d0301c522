"""Sort-based reference implementation of a manifest's Merkle trees in pure Python."""

from hashlib import sha256
from itertools import groupby


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(doc_id, text=None, lang=None, source=None, n_chars=None) -> str:
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *[
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        ]
    )


def fold(node: str, proof) -> str:
    for left, right in proof:
        node = digest(left, node, right)
    return node


def _build_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        padded = [*nodes, ""]
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index >> height
            proof.append((padded[i - 1], "") if i % 2 else ("", padded[i + 1]))
        nodes, height = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], height + 1
    return nodes[0], proofs


def records(rows) -> dict[int, tuple]:
    """Map each document ID to its leaf hash, subroot, root and proof. IDs must be unique."""
    rows = sorted(
        rows, key=lambda row: (row[2] is not None, (row[2] or "").encode(), row[0])
    )
    groups = [list(group) for _, group in groupby(rows, lambda row: row[2])]
    subtrees = [_build_tree([leaf_hash(*row) for row in group]) for group in groups]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees])
    return {
        row[0]: (leaf_hash(*row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    }
