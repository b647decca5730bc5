"""Tests for the corpus operators. All texts and chat turns in these tests are synthetic."""
