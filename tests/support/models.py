"""Sequential reference implementation of CDC replay that rejects stale updates."""

import random

from tests.support.tables import timestamp_at


def random_history(seed):
    """Generate changes in log order across two partitions, with timestamp ties and about a third on one hot key."""
    rng = random.Random(seed)
    positions = sorted(
        {(rng.randrange(-10_000, 30_000), rng.randrange(2)) for _ in range(3000)}
    )
    return [
        (
            "orders",
            max(0, rng.randrange(-150, 300)),
            *position,
            rng.random() < 0.15,
            timestamp_at(rng.randrange(6)),
        )
        for position in positions
    ]


def replay_sequentially(history, state):
    """Apply ``history`` in place to ``state``, a mapping of row ID to (source timestamp, offset).

    Return (offset, partition, previously stored timestamp, outcome) for each change.
    """
    outcomes = []
    for _, row_id, offset, partition, is_delete, source_ts in history:
        stored_ts = state.get(row_id, [None])[0]
        if is_delete:
            outcome = "deleted" if state.pop(row_id, None) else "delete_noop"
        elif stored_ts and stored_ts > source_ts:
            outcome = "rejected"
        else:
            outcome, state[row_id] = "updated" if stored_ts else "inserted", (
                source_ts,
                offset,
            )
        outcomes.append((offset, partition, stored_ts, outcome))
    return outcomes
