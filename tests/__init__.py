"""Test suite for the tillwork library."""

import pytest

pytest.register_assert_rewrite("tests.support")
