"""DataFrame -> DataFrame building blocks.

dedupe       latest row per key (partial WindowGroupLimit before the shuffle)
joins        orphan flags and latest-value lookups that never drop or multiply rows
incremental  watermarks, upserts (plain, ranked, insert-if-absent, new columns)
sequence     previous-row lookup that splits large groups over many tasks
checks       the generic data checks, each returning its violations
contract     schema rules checked before a load
calendar     date spines, the date dimension and fiscal calendars
"""
