"""The segmentation plan, the restartable job that runs it, and the job's entry points."""
