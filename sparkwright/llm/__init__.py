"""Operators that turn a raw text corpus into training data: quality scores,
duplicate removal, benchmark decontamination, licence and language labels,
packing and resharding.

Each module holds one operator on DataFrames and a job that reads the
``documents`` table of a data folder and applies it. Operators read the columns
they name and ignore all others, so extra columns never clash.
"""
