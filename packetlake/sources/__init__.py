"""Readers and writers of the landed store, messages, binlog envelopes and extraction slices."""
