"""Jobs: whole-table runs of the operators over a folder of input tables.

Each job takes a session and the folder holding the check results and
clinical tables (``<name>.parquet``), and returns a lazy DataFrame. Jobs
that must persist results write them to a :class:`~qualnet.sources.RunFolder`
under the session's output root; whoever needs these tables passes the folder
to write to as ``out``.
"""
