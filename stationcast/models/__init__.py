"""Temperature models: training, persistence, serving and diagnostics."""
