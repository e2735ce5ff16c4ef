"""Dependencies between flights: connections, aircraft rotations and delay propagation through the network."""
