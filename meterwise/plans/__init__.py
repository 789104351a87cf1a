"""Composed jobs: each public function of :mod:`meterwise.plans.queries` takes a
session and a folder of input tables and returns the job's result DataFrame."""
