"""A scalable trigram language model stored as sharded Elias-Fano tries; see `model`."""
