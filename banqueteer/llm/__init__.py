"""Jobs that turn a raw text corpus into training data: filters, deduplication, counting and packing.

Each module holds one operator over DataFrames; ``queries`` applies them to the
stored tables. Nothing outside this package imports it.
"""
