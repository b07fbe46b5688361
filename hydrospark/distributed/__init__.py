"""Distributed primitives that keep tasks balanced under data skew."""
