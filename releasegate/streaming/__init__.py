"""Structured Streaming versions of the gate and of the snapshot measures.

Each query reads its tables as file streams, keeps its state in Spark's
state store or in tables under a state folder, and writes results with
``foreachBatch`` so a replayed micro-batch overwrites what it wrote before:
after a stop, a restart from the checkpoint neither loses nor double-counts
rows.
"""
