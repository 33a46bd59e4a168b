"""Jobs over a folder of input tables: each function takes a session and the folder, reads the
tables it needs, and returns the job's result as a DataFrame.

Jobs that write (stored views, serving versions, topics, counter tables) do so under a fresh
folder inside the session's shared checkpoint folder.
"""
