"""Defaults shared by the query plans."""

from __future__ import annotations

from datetime import datetime

# Default as-of time of the jobs: the end of the stored tables' period
# (2024-01-01 to 2024-07-01). Pass ``now`` explicitly for any other snapshot.
AS_OF = datetime(2024, 7, 1)

CLAIM_SIZE = 2000  # tasks taken by a standalone claim
CYCLE_CLAIM_SIZE = 500  # tasks taken per cycle by the automatic loop
