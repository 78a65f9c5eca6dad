"""End-to-end, rerunnable batch jobs that take their inputs and output directory as arguments."""
