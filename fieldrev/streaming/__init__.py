"""Incremental jobs on Structured Streaming.

Both streams keep their progress in a streaming checkpoint and write, per
micro-batch, a mergeable partial result under the batch id.  Re-running a
batch after a stop overwrites the same partial, so a restart never loses or
double-counts input; the current result merges all partials.
"""
