"""End-to-end plans: the feature table and the jobs that read a folder of tables."""
