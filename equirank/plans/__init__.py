"""Pipelines: the scored session, the whole job, named jobs and reference SQL."""
