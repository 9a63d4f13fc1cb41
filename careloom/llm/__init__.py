"""Text preprocessing for language model training: cleaning, scoring, encoding and packing.

Unless documented otherwise, an operator returns one output row per input row, including duplicates,
with its result columns appended to the input columns. An input column with the same name as a
result column is overwritten; no other names are reserved. Null text is treated as an empty string,
text is never truncated, and an empty DataFrame produces an empty result.
"""
