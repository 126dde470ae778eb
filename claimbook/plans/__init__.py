"""End-to-end batch jobs that read inputs, publish outputs and log the results."""
