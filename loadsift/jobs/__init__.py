"""Batch jobs that write results. Each can be interrupted at any point and safely rerun on the same output folder."""
