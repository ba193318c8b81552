"""Inputs: stored CSV export lines, the published table and remote exports."""
