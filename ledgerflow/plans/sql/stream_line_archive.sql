SELECT value FROM branch_lines
