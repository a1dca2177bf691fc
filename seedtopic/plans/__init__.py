"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
tables and returns a DataFrame; jobs that store models or tables write them
under the session's shared folder (see ``seedtopic.workspace``)."""
