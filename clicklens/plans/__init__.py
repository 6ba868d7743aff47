"""Multi-step plans: task parameters, the feed loader and the task runners."""
