"""Tests for the askmart library."""
