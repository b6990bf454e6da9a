"""Readers for the hospital exports, and readers and writers for the tables derived from them."""
