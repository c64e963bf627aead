"""What jobs need from the cluster: a session, shared storage and durable progress records."""
