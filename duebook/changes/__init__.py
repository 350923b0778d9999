"""Current state and history derived from the invoice change data capture (CDC) feed."""
