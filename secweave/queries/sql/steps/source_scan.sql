FROM securities
