"""End-to-end jobs that read an input, process it and write the results to an output folder."""
