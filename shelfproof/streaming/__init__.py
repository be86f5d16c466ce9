"""Incremental jobs that process the files added since their last run, then stop.

Checkpoints and state are stored in each job's output folder. Rerunning a job resumes from there
without losing or duplicating rows, whether the previous run completed or was killed.
"""
