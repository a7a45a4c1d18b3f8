"""DataFrame-to-DataFrame operators on payments, scored documents and models."""
