"""Multi-step jobs that checkpoint their results and resume after an interruption."""
