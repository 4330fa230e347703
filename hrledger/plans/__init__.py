"""End-to-end feed jobs and the named queries built from the operators."""
