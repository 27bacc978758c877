"""Tests for the pollcrew library. All people, places and contact details are fictional."""
