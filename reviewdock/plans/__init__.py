"""Ready-made runs of every job over a capture, to rehearse a change on recorded traffic.

A plan takes a session and the folder of a capture (see `reviewdock.sources.capture`). It replays
the recorded input through the jobs into fresh outputs, and returns what it reads back from them.

Beside most plans stands a `..._SQL` constant that states the expected result independently, in
DuckDB's SQL over the capture's tables. The tests compare the two.
"""
