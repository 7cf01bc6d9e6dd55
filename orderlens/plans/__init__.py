"""Jobs: operators composed over a folder of raw tables, one function per report or job."""
