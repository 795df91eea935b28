from postlake.llm.cli import main

main()
