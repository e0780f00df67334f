"""Streaming jobs that incrementally update tables from billing lines and files.

Each takes a stream and an output folder, and returns a running ``StreamJob``. A job restarted with
the same folder resumes from its checkpoint. Watermarks are not used, because a billing line may
arrive many exports late and must still be counted.
"""

from billfold.streaming.intake import stream_distinct_lines, stream_file_intake
from billfold.streaming.revenue import (
    stream_order_revenue,
    stream_owner_revenue,
    stream_weekly_revenue,
)
from billfold.streaming.runner import StreamJob, watch_feed
from billfold.streaming.watch import stream_conflict_watch

__all__ = [
    "StreamJob",
    "stream_conflict_watch",
    "stream_distinct_lines",
    "stream_file_intake",
    "stream_order_revenue",
    "stream_owner_revenue",
    "stream_weekly_revenue",
    "watch_feed",
]
