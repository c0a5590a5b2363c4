"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame. Stages of training write their
output under a run folder in the shared work folder and read it back, so a
stopped job resumes from the last finished stage and later jobs reuse it.
"""
