from ticketscope.cli import main

main()
