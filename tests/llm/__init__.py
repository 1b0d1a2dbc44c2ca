"""Tests for the training-data operators. All test texts are synthetic."""
