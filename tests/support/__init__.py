"""Test data and simple single-machine reference implementations of the library's logic."""
