"""End-to-end jobs.  Each takes a session and the folder holding the input tables (plus
its own parameters), does its writes, and returns the job's result as a DataFrame."""
