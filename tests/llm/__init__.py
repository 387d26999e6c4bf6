"""Tests for the corpus processing operators."""
