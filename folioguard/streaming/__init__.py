"""Streaming entry points. Each processes the data that has arrived since its last run and then stops.

None of them uses a watermark, so late data is never dropped. A restart neither loses nor duplicates rows.
"""
