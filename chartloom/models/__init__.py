"""Pluggable embedders and generators, each with an offline default."""
