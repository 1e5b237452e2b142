from stowkeep.cli import main

main()
