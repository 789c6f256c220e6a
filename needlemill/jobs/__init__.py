"""End-to-end jobs that validate input, quarantine invalid records and write to an output folder."""
