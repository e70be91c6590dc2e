"""Structured Streaming jobs that keep results up to date.

Each job factory takes a stream and an output folder, and returns an unstarted `StreamingJob`. The
folder holds both the checkpoint and the output tables, so a restarted job resumes without losing or
double-counting input. It also stores the job's arguments, and restarting with different ones fails.

No job sets a watermark, because sales can arrive months late and must still be counted.
"""
