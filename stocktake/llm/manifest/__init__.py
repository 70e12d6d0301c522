"""A Merkle tree over a corpus, with per-document inclusion proofs; `merkle` is the entry point."""
