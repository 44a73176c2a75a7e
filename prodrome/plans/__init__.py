"""End-to-end batch jobs. Each takes input and output paths, validates its inputs first and is safe to rerun."""
