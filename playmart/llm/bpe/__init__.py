"""Byte-level byte-pair encoding (BPE): token counting, encoding and decoding."""
