"""Personnel pipeline: employees, absences, career moves, training and recruiting, through to the executive dashboard.

Every record concerns a person and must be accounted for, so invalid rows are quarantined with their error reasons.
"""
