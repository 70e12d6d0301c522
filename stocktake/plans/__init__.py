"""End-to-end jobs that compose operators, write outputs and log results."""
