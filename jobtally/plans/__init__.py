"""End-to-end jobs. Each reads the input tables in ``data_dir`` and returns its result as a DataFrame.

``data_dir`` is a directory, or any list of locations that ``jobtally.sources.inputs.Inputs`` accepts.

Jobs that also write tables, publish releases or export files take an ``out_dir``. If it is omitted, they
write to a new subdirectory of the session's shared checkpoint directory.
"""
