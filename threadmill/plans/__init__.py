"""End-to-end jobs that compose operators, write outputs and report run results."""
