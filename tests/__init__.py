"""Tests for the shelfcast library."""
