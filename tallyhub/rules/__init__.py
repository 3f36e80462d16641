"""Load-time rules: checks that flag rows, quotas, guards, encryption and
validated loads that append good rows and set bad rows aside."""
