"""Multi-step pipelines that take all input and output paths and tables as arguments."""
