"""Test suite for hearthlake."""
