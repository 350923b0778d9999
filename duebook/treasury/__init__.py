"""Treasury operations: payment reconciliation and allocation, cash planning and balance valuation."""
