"""Tests for the library. All ids, addresses and messages are synthetic."""
