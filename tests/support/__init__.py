"""Test helpers: assertions, hand-built inputs and pure-Python reference implementations of every job."""
