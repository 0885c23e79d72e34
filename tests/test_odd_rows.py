"""The jobs agree with their reference SQL on the odd tables (nulls,
repeated rows, repeated keys), except where those tables break a promise."""

import os

import pytest

from resinflow.plans import sql as reference
from tests.test_reference_sql import JOBS

# The odd scraped prices give two prices for one day and code; these jobs
# fail on that by design (see test_scraped_conflict_fails).
CONFLICTED = {"scraped_margin_inputs", "film_processing_margins"}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_scraped_conflict_fails(spark, odd):
    with pytest.raises(Exception, match="two scraped prices"):
        JOBS["scraped_margin_inputs"](spark, odd).collect()
