"""DataFrame-to-DataFrame jobs.  None of them reads or writes storage."""
