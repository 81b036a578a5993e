"""Test helpers: synthetic tables, pure Python reference implementations of the jobs, and row comparison."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
